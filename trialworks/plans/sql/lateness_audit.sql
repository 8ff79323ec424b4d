-- How late servicing events arrive, per band.
WITH l AS (SELECT epoch_us(ingest_time) - epoch_us(event_time) AS us FROM servicing_events),
b AS (
    SELECT us, CASE WHEN us < 0 THEN 'negative' WHEN us < 3600e6 THEN '0-1h' WHEN us < 86400e6 THEN '1h-1d'
                    WHEN us < 3 * 86400e6 THEN '1d-3d' WHEN us < 7 * 86400e6 THEN '3d-7d'
                    WHEN us < 30 * 86400e6 THEN '7d-30d' ELSE '30d+' END AS band
    FROM l
),
done AS (SELECT 1)
SELECT band, count(*) AS events, count(*)::DOUBLE / sum(count(*)) OVER () AS share,
       floor(max(us) / 1e6)::BIGINT AS max_lateness_seconds
FROM b GROUP BY band
