-- Each counted contact with the earliest payment of its loan in the 14 days after it.
WITH counted AS (
    SELECT * FROM servicing_events WHERE ingest_time - event_time <= INTERVAL 7 DAY
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_time DESC) = 1
),
events AS (SELECT * REPLACE (trim(lower(event_type), ' ') AS event_type) FROM counted),
payments AS (SELECT event_id, loan_id, event_time, amount FROM events WHERE event_type = 'payment' AND amount > 0)
SELECT c.event_id AS contact_event_id, c.loan_id, trim(lower(any_value(c.channel)), ' ') AS channel, any_value(c.event_time) AS contacted_at,
       min(p.event_time) AS paid_at, arg_min(struct_pack(a := p.amount), (p.event_time, p.event_id)).a AS paid_amount
FROM events c LEFT JOIN payments p
  ON p.loan_id = c.loan_id AND p.event_time > c.event_time AND p.event_time <= c.event_time + INTERVAL 14 DAY
WHERE c.event_type = 'contact'
GROUP BY c.event_id, c.loan_id
