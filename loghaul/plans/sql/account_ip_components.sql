-- Accounts linked through shared client addresses: each account's smallest linked account and the component size.
-- Labels spread account -> address -> account until no label shrinks (a keyed recursive CTE).
WITH RECURSIVE edges AS (
    SELECT DISTINCT account_id AS a, client_ip AS i FROM r WHERE account_id IS NOT NULL AND client_ip IS NOT NULL),
labels(a, label) USING KEY (a) AS (
    SELECT DISTINCT a, a FROM edges
    UNION
    SELECT nxt.a, nxt.label FROM (
        SELECT e2.a, min(l.label) AS label
        FROM labels l JOIN edges e1 ON e1.a = l.a JOIN edges e2 ON e2.i = e1.i
        GROUP BY e2.a) nxt
    JOIN recurring.labels cur ON cur.a = nxt.a
    WHERE nxt.label < cur.label)
SELECT a AS account_id, label AS component_id, count(*) OVER (PARTITION BY label) AS component_size
FROM labels
