-- Loan-file rows with an early-delinquency status, matched exactly.
SELECT * FROM loan_tape WHERE loan_status IN ('Late (16-30 days)', 'Late (31-120 days)')
