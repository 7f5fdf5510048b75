"""Every job that can be run by name: each takes (spark, tables_dir) and returns a table."""

from tablewright.plans import (bank, changes, checks, ledger, photos, retail, staff, streams, towns,
                               users)

JOBS = {job.__name__: job for job in (
    bank.account_future_value, bank.adjacent_balance_difference, bank.future_value_table,
    bank.holder_name_key_check, bank.holders_balance_above, bank.holders_full_name,
    bank.request_due_dates, bank.request_not_null_check, bank.request_repeat_check,
    bank.savings_goal_report, bank.ssn_duplicate_check,
    changes.add_column_to_table, changes.delete_every_third_address,
    changes.delete_managed_high_earners, changes.department_purge,
    changes.department_what_if_average, changes.employee_full_names_view,
    changes.insert_missing_project_links, changes.open_default_accounts,
    changes.reassign_recent_hires, changes.staff_salary_raise, changes.touch_changed_rows,
    checks.bank_bulk_load, checks.check_restrict_delete, checks.declared_domain_check,
    checks.department_head_one_to_one_check, checks.manager_self_reference_check,
    checks.photo_reference_check, checks.project_link_bridge_check, checks.staff_bulk_load,
    checks.staff_integrity_report,
    ledger.ledger_apply_requests, ledger.ledger_audit_log, ledger.ledger_deposits,
    ledger.ledger_notifications, ledger.ledger_request_verdicts, ledger.ledger_transfers,
    ledger.ledger_withdrawals, ledger.monthly_account_statements,
    photos.long_description_summaries, photos.newest_comment_ordinal_date,
    photos.photo_engagement_counts, photos.photo_summaries_day10, photos.top_commented_photos,
    retail.reprice_by_address, retail.retail_schema_build, retail.retail_store_summary,
    retail.store_parking_directory, retail.store_reorganisation,
    staff.above_department_average, staff.department_manager_min_salary,
    staff.department_salary_totals, staff.departments_max_salary_outside,
    staff.distinct_job_titles, staff.early_hires_selected_departments,
    staff.employee_address_report, staff.employee_first_letters, staff.employee_manager_report,
    staff.employee_service_units, staff.employees_by_salary_level, staff.employees_from_town,
    staff.employees_hired_after_2000_view, staff.employees_salary_above_35000,
    staff.employees_salary_at_least, staff.employees_salary_ordering,
    staff.employees_without_manager_count, staff.employees_without_project,
    staff.first_names_starting_sa, staff.first_projects_top10, staff.job_titles_without_engineer,
    staff.last_names_containing_ei, staff.lowest_department_average, staff.management_span,
    staff.min_average_salary_departments, staff.min_salary_selected_departments,
    staff.project_names_masked, staff.project_staff_stats, staff.projects_started_2011_2012,
    staff.projects_without_staff_count, staff.recent_hires_top7, staff.recent_open_project_staff,
    staff.salary_level_report, staff.sales_finance_hires, staff.short_last_names,
    staff.tenure_band_histogram, staff.third_highest_salary_per_department,
    staff.top_paid_per_department, staff.town_resident_maxima,
    streams.ledger_stream_audit, streams.ledger_stream_balances,
    streams.ledger_stream_notifications, streams.photo_likes_stream_counts,
    towns.town_letter_join, towns.town_name_recode, towns.towns_by_byte_length,
    towns.towns_by_initial, towns.towns_starting_with, towns.towns_with_two_a,
    towns.towns_word_comprised,
    users.user_address_changes, users.user_email_providers, users.user_photo_engagement,
    users.users_by_ip_shape, users.users_table_create_and_fill,
)}
