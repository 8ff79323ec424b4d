-- Payments by the channel of the loan's last contact before them.
WITH {{latest_servicing}}
pairs AS (
    SELECT p.event_id, p.loan_id, p.amount, lower(trim(c.channel, ' ')) AS channel, epoch_us(p.event_time) - epoch_us(c.event_time) AS waited,
        row_number() OVER (PARTITION BY p.event_id ORDER BY c.event_time DESC NULLS LAST, c.event_id DESC) AS place
    FROM latest_events p
    LEFT JOIN latest_events c ON c.loan_id = p.loan_id AND c.event_type = 'contact' AND c.channel IS NOT NULL AND c.event_time < p.event_time
    WHERE p.event_type = 'payment' AND p.amount > 0
)
SELECT channel, count(*) AS payments, count(DISTINCT loan_id) AS loans, sum(amount) AS amount_total, avg(waited) / 86400e6 AS avg_days
FROM pairs WHERE place = 1 GROUP BY channel
