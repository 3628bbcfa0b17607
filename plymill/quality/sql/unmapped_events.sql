SELECT raw.event, count(*) AS games,
       CASE
           WHEN lower(trim(raw.event, ' ')) IN ('classical', 'classical tournament', 'correspondence') THEN 'Classical'
           WHEN lower(trim(raw.event, ' ')) IN ('blitz', 'blitz tournament') THEN 'Blitz'
           WHEN lower(trim(raw.event, ' ')) IN ('bullet', 'bullet tournament') THEN 'Bullet'
       END AS suggested_class
FROM raw_games AS raw JOIN $normalize_event AS mapped USING (src_row)
WHERE raw.event IS NOT NULL AND mapped.event IS NULL
GROUP BY raw.event
