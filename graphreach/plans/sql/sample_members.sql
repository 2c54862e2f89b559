-- One reproducible member draw per trial.
WITH RECURSIVE
v AS (SELECT DISTINCT user_id AS id FROM members),
pos AS (SELECT id, row_number() OVER (ORDER BY id) - 1 AS p FROM v),
t AS (SELECT range AS trial FROM range(1000))
SELECT t.trial, pos.id FROM t JOIN pos
  ON pos.p = ('0x' || substr(md5(CAST(t.trial AS VARCHAR)), 1, 8))::BIGINT % (SELECT count(*) FROM v)
