"""DuckDB SQL stating the expected inventory of web sites."""

SITE_INVENTORY_SQL = r"""
SELECT host, array_to_string(string_split(host, '.')[-2:], '.') AS domain, count(*) AS pages,
       count(DISTINCT nullif(section, '')) AS sections, coalesce(sum(links), 0) AS links
FROM (SELECT CASE WHEN contains(url, '://') THEN lower(regexp_extract(url, '://([^/?#]*)', 1)) END AS host,
             regexp_extract(url, '://[^/?#]*/([^/?#]*)', 1) AS section,
             len(string_split(lower(html), '<a href=')) - 1 AS links
      FROM pages)
GROUP BY host"""
