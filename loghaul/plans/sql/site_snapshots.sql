-- Every valid site snapshot message, decoded and typed, with its plugins value and shape (DuckDB).
-- Zone-less times are read in UTC-07:00; instants are returned as UTC timestamps.
WITH m AS (
    SELECT msg_offset, year, month, day, json, CASE WHEN json_valid(json) THEN json_type(json) END AS jt
    FROM site_snapshots
),
t AS (
    SELECT msg_offset, year, month, day,
        json_extract_string(json, '$.prnm') AS product,
        json_extract_string(json, '$.fqdn') AS hostname,
        json_extract_string(json, '$.event_time_iso8601') AS et,
        json_extract_string(json, '$.db_host') AS database_host,
        json_extract_string(json, '$.db_name') AS database_name,
        json_extract_string(json, '$.db_port') AS database_port,
        json_extract_string(json, '$.db_socket') AS database_socket,
        json_extract_string(json, '$.db_version') AS database_version,
        json_extract_string(json, '$.last_post') AS lp,
        json_extract_string(json, '$.num_comments') AS nc,
        json_extract_string(json, '$.num_posts') AS np,
        json_extract_string(json, '$.num_users') AS nu,
        json_extract_string(json, '$.options_table') AS options_table,
        json_extract_string(json, '$.theme') AS theme,
        json_extract_string(json, '$.url') AS url,
        json_extract_string(json, '$.version') AS version,
        json_extract(json, '$.plugins') AS plugins
    FROM m WHERE jt = 'OBJECT'
),
shaped AS (
    SELECT *,
        CASE WHEN plugins IS NULL OR json_type(plugins) = 'NULL' THEN 'absent'
             WHEN json_type(plugins) = 'ARRAY' AND json_array_length(plugins) = 0 THEN 'empty'
             WHEN json_type(plugins) = 'ARRAY'
                  AND list_bool_and(list_transform(json_extract(plugins, '$[*]'), lambda e: json_type(e) = 'OBJECT'))
                  THEN 'array'
             WHEN json_type(plugins) = 'OBJECT' THEN 'object'
             ELSE 'other' END AS plugins_shape
    FROM t
)
SELECT msg_offset, year, month, day, product, hostname,
       CASE WHEN regexp_full_match(et, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?')
             THEN try_strptime(substr(et, 1, 19), '%Y-%m-%dT%H:%M:%S')
                  - to_minutes(CASE WHEN regexp_extract(et, '(Z|[+-]\d{2}:\d{2})$', 1) = '' THEN -420 WHEN regexp_extract(et, '(Z|[+-]\d{2}:\d{2})$', 1) = 'Z' THEN 0
                               ELSE (CASE WHEN substr(regexp_extract(et, '(Z|[+-]\d{2}:\d{2})$', 1), 1, 1) = '-' THEN -1 ELSE 1 END)
                                    * (CAST(substr(regexp_extract(et, '(Z|[+-]\d{2}:\d{2})$', 1), 2, 2) AS INTEGER) * 60 + CAST(substr(regexp_extract(et, '(Z|[+-]\d{2}:\d{2})$', 1), 5, 2) AS INTEGER)) END)
                  + to_milliseconds(CASE WHEN regexp_extract(et, '\.(\d{1,9})', 1) = '' THEN 0 ELSE CAST(rpad(substr(regexp_extract(et, '\.(\d{1,9})', 1), 1, 3), 3, '0') AS INTEGER) END)
        END AS event_time,
       database_host, database_name, database_port, database_socket, database_version,
       CASE WHEN regexp_full_match(lp, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?')
             THEN try_strptime(substr(lp, 1, 19), '%Y-%m-%dT%H:%M:%S')
                  - to_minutes(CASE WHEN regexp_extract(lp, '(Z|[+-]\d{2}:\d{2})$', 1) = '' THEN -420 WHEN regexp_extract(lp, '(Z|[+-]\d{2}:\d{2})$', 1) = 'Z' THEN 0
                               ELSE (CASE WHEN substr(regexp_extract(lp, '(Z|[+-]\d{2}:\d{2})$', 1), 1, 1) = '-' THEN -1 ELSE 1 END)
                                    * (CAST(substr(regexp_extract(lp, '(Z|[+-]\d{2}:\d{2})$', 1), 2, 2) AS INTEGER) * 60 + CAST(substr(regexp_extract(lp, '(Z|[+-]\d{2}:\d{2})$', 1), 5, 2) AS INTEGER)) END)
                  + to_milliseconds(CASE WHEN regexp_extract(lp, '\.(\d{1,9})', 1) = '' THEN 0 ELSE CAST(rpad(substr(regexp_extract(lp, '\.(\d{1,9})', 1), 1, 3), 3, '0') AS INTEGER) END)
        END AS last_post,
       try_cast(trunc(try_cast(nc AS DECIMAL(38, 18))) AS INTEGER) AS number_comments, try_cast(trunc(try_cast(np AS DECIMAL(38, 18))) AS INTEGER) AS number_posts, try_cast(trunc(try_cast(nu AS DECIMAL(38, 18))) AS INTEGER) AS number_users,
       options_table, theme, url, version, plugins_shape,
       CAST(CASE plugins_shape
            WHEN 'array' THEN list_sum(list_transform(json_extract(plugins, '$[*]'), lambda e: len(json_keys(e))))
            WHEN 'object' THEN len(json_keys(plugins)) ELSE 0 END AS INTEGER) AS plugin_count,
       plugins
FROM shaped
