-- Daily counts of emitted session paths and their lengths.
WITH t AS (
  SELECT log_id, user_id, log_type, TRY_CAST(trim(ts) AS DECIMAL(38, 9)) AS n FROM click_logs
  WHERE log_type IN ('search', 'home', 'product_list', 'login', 'product_detail', 'payment')
    AND user_id IS NOT NULL AND trim(user_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> ''
), e AS (
  SELECT log_id, user_id, log_type AS page,
         make_timestamp(CAST(floor(CASE WHEN n > 1000000000000 THEN n * 1000 ELSE n * 1000000 END) AS BIGINT)) AS event_time
  FROM t WHERE n > 0 AND n < 100000000000000000
), ev AS (
  SELECT *, CAST(event_time + INTERVAL 8 HOUR AS DATE) AS ds FROM e WHERE event_time >= TIMESTAMP '2019-12-31 16:00:00'
), o AS (
  SELECT *, lag(event_time) OVER w AS pt, lag(page) OVER w AS pp FROM ev
  WINDOW w AS (PARTITION BY user_id, ds ORDER BY event_time, log_id)
), g AS (
  SELECT *, (pt IS NULL OR epoch_us(event_time) - epoch_us(pt) > 7200000000) AS brk FROM o
), h AS (
  SELECT *, (brk OR page IS DISTINCT FROM pp) AS chg FROM g
), num AS (
  SELECT *, sum(CAST(brk AS INTEGER)) OVER w2 AS session, sum(CAST(chg AS INTEGER)) OVER w2 AS run FROM h
  WINDOW w2 AS (PARTITION BY user_id, ds ORDER BY event_time, log_id, chg DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), runs AS (
  SELECT DISTINCT ON (user_id, ds, run) user_id, ds, session, run, page FROM num WHERE chg
), paths AS (
  SELECT user_id, ds, session, run,
         list(page) OVER (PARTITION BY user_id, ds, session ORDER BY run ROWS BETWEEN 14 PRECEDING AND CURRENT ROW) AS pages
  FROM runs
), emitted AS (
  SELECT n.ds, n.user_id, n.log_id, array_to_string(p.pages, ' -> ') AS path_sequence
  FROM num n JOIN paths p ON p.user_id = n.user_id AND p.ds = n.ds AND p.session = n.session AND p.run = n.run
  WHERE len(p.pages) >= 2
)
SELECT ds, path_sequence, count(*) AS visit_count, CAST(len(string_split(path_sequence, ' -> ')) AS INTEGER) AS path_length
FROM emitted GROUP BY ds, path_sequence
