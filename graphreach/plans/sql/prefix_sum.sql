-- Inclusive running total of the sequence in position order.
WITH RECURSIVE
s AS (SELECT pos, value FROM sequence_values)
SELECT pos, value, CAST(sum(value) OVER (ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS prefix_sum FROM s
