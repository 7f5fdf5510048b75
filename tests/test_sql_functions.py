from tablewright.functions import sql


def test_sql_functions(spark):
    sql.register(spark)
    row = spark.sql(
        "SELECT salary_level(29999.99) AS a, salary_level(50000) AS b, salary_level(NULL) AS c, "
        "word_comprised('oistmiahf', 'Sofia') AS d, word_comprised('oistmiahf', 'Sofía ') AS e, "
        "fold_text('ÅLBY') AS f, future_value(1000, 0.125, 5) AS g").first()
    assert (row.a, row.b, row.c, row.d, row.e, row.f) == ("Low", "Average", None, True, False, "alby")
    assert str(row.g) == "1842.44"
