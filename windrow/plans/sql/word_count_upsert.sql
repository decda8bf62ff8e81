SELECT word, old_count, coalesce(occurrences, 0) AS added,
       try_cast(coalesce(old_count, 0)::HUGEINT + added AS BIGINT) AS new_count,
       CASE WHEN old_count IS NULL THEN 'inserted' WHEN added = 0 THEN 'unchanged' ELSE 'updated' END
           AS change_kind
FROM (SELECT msg_key AS word, count_value AS old_count FROM current_counts)
FULL JOIN (SELECT word, count(*) AS occurrences FROM text_words GROUP BY word) USING (word)
