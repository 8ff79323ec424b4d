-- Payment and severe-roll probabilities from the rule scorecards.
SELECT borrower_id,
    least(greatest(0.40 + CASE WHEN fico_tier = 'Prime' THEN 0.15 ELSE 0.0 END
                        + CASE WHEN fico_tier = 'Near-Prime' THEN 0.07 ELSE 0.0 END
                        + CASE WHEN experiment_group = 'treatment' THEN 0.08 ELSE 0.0 END
                        + CASE WHEN loan_balance > 20000 THEN -0.05 ELSE 0.0 END, 0.05), 0.95)::DOUBLE AS pay_probability,
    CASE WHEN payment_made_flag = 1 THEN 0.02
         ELSE least(greatest(0.30 + CASE WHEN fico_tier = 'Subprime' THEN 0.15 ELSE 0.0 END
                                  + CASE WHEN experiment_group = 'treatment' THEN -0.03 ELSE 0.0 END, 0.05), 0.90) END::DOUBLE AS severe_probability
FROM enriched
