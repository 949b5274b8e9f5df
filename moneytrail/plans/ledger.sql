-- The ledger of one load, written as DuckDB common table expressions over
-- the raw inputs wire_transfer, pattern_file_line, bank_master and
-- account_master. It states the load rules in plain SQL and serves as an
-- independent statement of what the Spark load computes; each query's own
-- SQL is appended after these definitions.
feed_line AS (
    SELECT * EXCLUDE (_copy) FROM (
        SELECT *, row_number() OVER (PARTITION BY feed_file, line_no) AS _copy
        FROM wire_transfer) WHERE _copy = 1
),
feed_text AS (
    SELECT *,
        regexp_replace(timestamp, '^\s+|\s+$', '', 'g') AS _t,
        regexp_replace(amount_received, '^\s+|\s+$', '', 'g') AS _ar,
        regexp_replace(amount_sent, '^\s+|\s+$', '', 'g') AS _as,
        regexp_replace(is_laundering, '^\s+|\s+$', '', 'g') AS _fl
    FROM feed_line
),
feed_parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(_t, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}')
              AND CAST(regexp_extract(_t, ' ([0-9]+):', 1) AS INTEGER) <= 23
             THEN try_cast(
                 regexp_extract(_t, '^([0-9]+)/', 1) || '-'
                 || lpad(regexp_extract(_t, '^[0-9]+/([0-9]+)/', 1), 2, '0') || '-'
                 || lpad(regexp_extract(_t, '^[0-9]+/[0-9]+/([0-9]+) ', 1), 2, '0') || ' '
                 || lpad(regexp_extract(_t, ' ([0-9]+):', 1), 2, '0') || ':'
                 || lpad(regexp_extract(_t, ':([0-9]+)$', 1), 2, '0') || ':00' AS TIMESTAMP)
        END AS _ts,
        CASE WHEN regexp_full_match(_ar, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
             THEN try_cast(_ar AS DECIMAL(20, 2)) END AS _received,
        CASE WHEN regexp_full_match(_as, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
             THEN try_cast(_as AS DECIMAL(20, 2)) END AS _sent,
        regexp_full_match(_fl, '[+-]?[0-9]+') AS _flag_ok,
        regexp_matches(_fl, '[1-9]') AS _flag
    FROM feed_text
),
feed_checked AS (
    SELECT *,
        CASE WHEN is_laundering IS NULL THEN 'short_row'
             WHEN _ts IS NULL THEN 'bad_timestamp'
             WHEN _received IS NULL OR _sent IS NULL THEN 'bad_amount'
             WHEN NOT _flag_ok THEN 'bad_flag'
        END AS reject_reason
    FROM feed_parsed
),
rejected_line AS (
    SELECT feed_file, line_no, reject_reason FROM feed_checked WHERE reject_reason IS NOT NULL
),
feed_long AS (
    SELECT * FROM feed_checked WHERE is_laundering IS NOT NULL
),
accepted AS (
    SELECT feed_file, line_no,
        row_number() OVER (ORDER BY feed_file, line_no) AS transaction_id,
        _ts AS timestamp, source_bank, source_account, dest_bank, dest_account,
        _received AS amount_received, currency_received, _sent AS amount_sent,
        currency_sent, form_of_payment, _flag AS is_laundering
    FROM feed_checked WHERE reject_reason IS NULL
),
laundering_pattern AS (
    SELECT * FROM (VALUES (11, 'FAN-IN'), (12, 'FAN-OUT'), (13, 'GATHER-SCATTER'),
                          (14, 'SCATTER-GATHER'), (15, 'RANDOM'), (16, 'STACK'),
                          (17, 'BIPARTITE'), (18, 'CYCLE')) AS t(pattern_id, pattern_name)
),
attempt_marked AS (
    SELECT *,
        max(CASE WHEN starts_with(line, 'BEGIN LAUNDERING ATTEMPT - ') THEN line_no END)
            OVER (PARTITION BY pattern_file ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS begin_last,
        max(CASE WHEN starts_with(line, 'END LAUNDERING ATTEMPT') THEN line_no END)
            OVER (PARTITION BY pattern_file ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS end_last,
        starts_with(line, 'BEGIN LAUNDERING ATTEMPT - ') AS is_begin,
        starts_with(line, 'END LAUNDERING ATTEMPT') AS is_end
    FROM pattern_file_line
),
attempt_head AS (
    SELECT pattern_file, line_no AS block_line,
        row_number() OVER (PARTITION BY pattern_file ORDER BY line_no) AS attempt_no,
        regexp_replace(regexp_extract(substr(line, 28), '^([^:]*)', 1), '^\s+|\s+$', '', 'g')
            AS pattern_name,
        CASE WHEN contains(substr(line, 28), ':')
             THEN regexp_replace(regexp_extract(substr(line, 28), '^[^:]*:(.*)$', 1),
                                 '^\s+|\s+$', '', 'g') END AS note
    FROM attempt_marked WHERE is_begin
),
attempt_closed AS (
    SELECT DISTINCT pattern_file, begin_last AS block_line
    FROM attempt_marked WHERE is_end AND begin_last IS NOT NULL
),
attempt_split AS (
    SELECT pattern_file, line_no, begin_last AS block_line,
        regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1) AS f
    FROM attempt_marked
    WHERE begin_last IS NOT NULL AND NOT is_begin
      AND (end_last IS NULL OR end_last < begin_last)
),
attempt_fields AS (
    SELECT pattern_file, line_no, block_line,
        [CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
              THEN replace(substr(x, 2, length(x) - 2), '""', '"') ELSE x END
         FOR x IN f] AS g
    FROM attempt_split WHERE len(f) >= 11
),
attempt_text AS (
    SELECT pattern_file, line_no, block_line,
        g[1] AS timestamp, g[2] AS source_bank, g[3] AS source_account, g[4] AS dest_bank,
        g[5] AS dest_account, g[6] AS amount_received, g[7] AS currency_received,
        g[8] AS amount_sent, g[9] AS currency_sent, g[10] AS form_of_payment,
        g[11] AS is_laundering,
        regexp_replace(g[1], '^\s+|\s+$', '', 'g') AS _t,
        regexp_replace(g[6], '^\s+|\s+$', '', 'g') AS _ar,
        regexp_replace(g[8], '^\s+|\s+$', '', 'g') AS _as,
        regexp_replace(g[11], '^\s+|\s+$', '', 'g') AS _fl
    FROM attempt_fields
),
attempt_typed AS (
    SELECT *,
        CASE WHEN regexp_full_match(_t, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}')
              AND CAST(regexp_extract(_t, ' ([0-9]+):', 1) AS INTEGER) <= 23
             THEN try_cast(
                 regexp_extract(_t, '^([0-9]+)/', 1) || '-'
                 || lpad(regexp_extract(_t, '^[0-9]+/([0-9]+)/', 1), 2, '0') || '-'
                 || lpad(regexp_extract(_t, '^[0-9]+/[0-9]+/([0-9]+) ', 1), 2, '0') || ' '
                 || lpad(regexp_extract(_t, ' ([0-9]+):', 1), 2, '0') || ':'
                 || lpad(regexp_extract(_t, ':([0-9]+)$', 1), 2, '0') || ':00' AS TIMESTAMP)
        END AS _ts,
        CASE WHEN regexp_full_match(_ar, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
             THEN try_cast(_ar AS DECIMAL(20, 2)) END AS _received,
        CASE WHEN regexp_full_match(_as, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
             THEN try_cast(_as AS DECIMAL(20, 2)) END AS _sent,
        regexp_full_match(_fl, '[+-]?[0-9]+') AS _flag_ok,
        regexp_matches(_fl, '[1-9]') AS _flag
    FROM attempt_text
),
attempt_row AS (
    SELECT a.pattern_file, a.line_no, h.attempt_no, h.pattern_name, p.pattern_id, h.note,
        (c.block_line IS NOT NULL) AS complete,
        a._ts AS timestamp, a.source_bank, a.source_account, a.dest_bank, a.dest_account,
        a._received AS amount_received, a.currency_received, a._sent AS amount_sent,
        a.currency_sent, a.form_of_payment, a._flag AS is_laundering
    FROM attempt_typed a
    JOIN attempt_head h USING (pattern_file, block_line)
    LEFT JOIN attempt_closed c USING (pattern_file, block_line)
    LEFT JOIN laundering_pattern p ON p.pattern_name = h.pattern_name
    WHERE a._ts IS NOT NULL AND a._received IS NOT NULL AND a._sent IS NOT NULL AND a._flag_ok
),
transaction_pattern AS (
    SELECT DISTINCT t.transaction_id, r.pattern_id
    FROM accepted t JOIN attempt_row r
      ON t.timestamp = r.timestamp AND t.source_bank = r.source_bank
     AND t.source_account = r.source_account AND t.dest_bank = r.dest_bank
     AND t.dest_account = r.dest_account AND t.amount_received = r.amount_received
     AND t.currency_received = r.currency_received AND t.amount_sent = r.amount_sent
     AND t.currency_sent = r.currency_sent AND t.form_of_payment = r.form_of_payment
    WHERE r.pattern_id IS NOT NULL
),
financial_transaction AS (
    SELECT t.transaction_id, t.timestamp, t.form_of_payment, t.source_account, t.source_bank,
        t.dest_account, t.dest_bank, t.amount_sent, t.currency_sent, t.amount_received,
        t.currency_received,
        (SELECT min(l.pattern_id) FROM transaction_pattern l
          WHERE l.transaction_id = t.transaction_id) AS pattern_id,
        t.is_laundering
    FROM accepted t
),
account_pair AS (
    SELECT DISTINCT source_account AS account_id, source_bank AS bank_id FROM feed_long
    UNION
    SELECT DISTINCT dest_account, dest_bank FROM feed_long
),
bank AS (
    SELECT b.bank_id, m.name, m.country
    FROM (SELECT source_bank AS bank_id FROM feed_long
          UNION SELECT dest_bank FROM feed_long) b
    LEFT JOIN (SELECT bank_id, r.name, r.country
               FROM (SELECT bank_id, arg_max({'name': name, 'country': country}, updated_at) AS r
                     FROM bank_master GROUP BY bank_id)) m USING (bank_id)
),
bank_account AS (
    SELECT p.account_id, t.type, p.bank_id, p.bank_count
    FROM (SELECT account_id, min(bank_id) AS bank_id, count(*) AS bank_count
          FROM account_pair GROUP BY account_id) p
    LEFT JOIN (SELECT account_id,
                      min(CASE lower(regexp_replace(account_type, '^\s+|\s+$', '', 'g'))
                          WHEN 'individual' THEN 'Individual'
                          WHEN 'corporate' THEN 'Corporate'
                          WHEN 'government' THEN 'Government' END) AS type
               FROM account_master GROUP BY account_id) t USING (account_id)
)
