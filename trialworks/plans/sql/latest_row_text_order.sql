-- One raw row per borrower, latest by cohort date compared as text.
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
        PARTITION BY borrower_id
        ORDER BY cohort_date DESC NULLS LAST,
                 loan_balance ASC NULLS LAST, loan_status ASC NULLS LAST, int_rate ASC NULLS LAST,
                 debt_to_income ASC NULLS LAST, credit_score ASC NULLS LAST, annual_income ASC NULLS LAST,
                 prior_delinquency ASC NULLS LAST, recovery_amount ASC NULLS LAST, state ASC NULLS LAST,
                 experiment_group ASC NULLS LAST, payment_made_flag ASC NULLS LAST, rolled_to_severe ASC NULLS LAST
    ) AS rn
    FROM experiment_events
) WHERE rn = 1
