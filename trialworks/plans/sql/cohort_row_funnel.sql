-- Row counts per stage from the loan file to the staged borrowers.
SELECT 'tape_rows' AS stage, 1 AS step, (SELECT count(*) FROM loan_tape) AS n
UNION ALL SELECT 'late_rows', 2, (SELECT count(*) FROM loan_tape WHERE loan_status IN ('Late (16-30 days)', 'Late (31-120 days)'))
UNION ALL SELECT 'late_loans', 3, (SELECT count(*) FROM (SELECT DISTINCT * FROM loan_tape WHERE loan_status IN ('Late (16-30 days)', 'Late (31-120 days)')))
UNION ALL SELECT 'raw_rows', 4, (SELECT count(*) FROM experiment_events)
UNION ALL SELECT 'borrower_groups', 5, (SELECT count(*) FROM (SELECT DISTINCT borrower_id FROM experiment_events))
UNION ALL SELECT 'complete_rows', 6, (SELECT count(*) FROM newest_events WHERE borrower_id IS NOT NULL AND loan_balance IS NOT NULL AND credit_score IS NOT NULL)
UNION ALL SELECT 'staged', 7, (SELECT count(*) FROM staged)
