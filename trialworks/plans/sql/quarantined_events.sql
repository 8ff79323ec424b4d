-- Raw rows that staging drops, with the first reason that applies.
WITH older AS (FROM experiment_events EXCEPT ALL FROM newest_events)
SELECT *, if(borrower_id IS NULL, 'null_key', 'superseded') AS reason FROM older
UNION ALL
SELECT *, CASE WHEN borrower_id IS NULL THEN 'null_key' WHEN loan_balance IS NULL THEN 'null_balance'
               WHEN credit_score IS NULL THEN 'null_score' ELSE 'bad_label' END
FROM newest_events WHERE borrower_id IS NULL OR borrower_id NOT IN (SELECT borrower_id FROM staged)
