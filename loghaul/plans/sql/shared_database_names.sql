-- Database host and name pairs used by two or more sites, with those sites.
SELECT database_host, database_name, count(DISTINCT url) AS sites, list_sort(list(DISTINCT url)) AS urls
FROM snaps WHERE url IS NOT NULL AND database_host IS NOT NULL AND database_name IS NOT NULL
GROUP BY database_host, database_name HAVING count(DISTINCT url) >= 2
