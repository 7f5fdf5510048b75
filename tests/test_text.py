from tablewright.functions import text


def test_fold_matches_python_rule(spark):
    # Invented names with accents, capitals, letters without decomposition and emoji.
    names = ["Ålby", "ÉBENE", "Øster", "straße", "Ñаja", " Bay", "", "İzmir", "naïve 🙂"]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = [r[0] for r in df.select(text.fold("name")).collect()]
    assert got == [text.fold_text(n) for n in names]
    assert text.fold_text("Øster") == "øster" and text.fold_text("ÉBENE") == "ebene"


def test_wildcards_positions_and_prefixes(spark):
    # Invented addresses.
    df = spark.createDataFrame([("São Paulo 12",), ("sao.paulo",), ("Lyon",)], "a string")
    like = [r[0] for r in df.select(text.like_folded("a", "sao_paulo%")).collect()]
    assert like == [True, True, False]  # "_" also matches the dot
    pos = [r[0] for r in df.select(text.locate_folded("PAULO", "a")).collect()]
    assert pos == [5, 5, 0]
    starts = [r[0] for r in df.select(text.starts_with_folded("a", "SÃO")).collect()]
    assert starts == [True, True, False]


def test_counts_and_lengths(spark):
    df = spark.createDataFrame([("Ålby aa",), ("banana",)], "s string")
    row = df.select(text.byte_length("s"), text.char_length("s"),
                    text.count_occurrences("s", "a"), text.summary("s", 3)).collect()
    assert [tuple(r) for r in row] == [(8, 7, 2, "Ålb..."), (6, 6, 3, "ban...")]
