SELECT topic_partition,
    count(*) OVER so_far AS processed,
    count(*) OVER so_far - count(stage) OVER so_far AS clean,
    count(stage) OVER so_far AS dead_letter,
    msg_offset AS last_offset
FROM verdicts
WINDOW so_far AS (PARTITION BY topic_partition ORDER BY msg_offset ROWS UNBOUNDED PRECEDING)
QUALIFY processed % 500 = 0 OR processed = count(*) OVER (PARTITION BY topic_partition)
