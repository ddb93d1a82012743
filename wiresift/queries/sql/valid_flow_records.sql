SELECT * REPLACE (CASE WHEN isfinite(rate) THEN rate END AS rate)
FROM flow_records
WHERE isfinite(stime) AND saddr IS NOT NULL AND daddr IS NOT NULL AND isfinite(dur) AND dur >= 0
