"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

PAGE_URL_VERDICTS = r"""
WITH urls AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
           lower(regexp_extract(coalesce(url, ''), '(?s)://(.*)', 1)) AS address
    FROM pages
), sites(verdict, host, path) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'),
           ('allow', 'www.example.com', '/en/'), ('block', 'net', '/es/'), ('block', 'net', '/fr/')
), patterns(pattern, regex) AS (
    VALUES ('||adult-', '^([^/?#]*\.)?adult-'), ('||ads-', '^([^/?#]*\.)?ads-'),
           ('||ads.', '^([^/?#]*\.)?ads\.'), ('||casino-', '^([^/?#]*\.)?casino-'),
           ('||spam-', '^([^/?#]*\.)?spam-'), ('-bets.', '-bets\.'), ('-pills.', '-pills\.'),
           ('/cart/*?add=', '(?s)/cart/.*\?add='), ('/login^', '/login([^a-z0-9_.%-]|$)'),
           ('^sessionid=', '[^a-z0-9_.%-]sessionid='), ('.exe|', '\.exe$')
), by_site AS (
    SELECT page_id, arg_max(s.host || s.path, length(s.host || s.path)) AS rule,
           arg_max(s.verdict, length(s.host || s.path)) AS verdict
    FROM urls u JOIN sites s
      ON (u.host = s.host OR ends_with(u.host, '.' || s.host)) AND starts_with(u.path, s.path)
    GROUP BY page_id
), by_pattern AS (
    SELECT page_id, arg_max(pattern, (length(pattern), pattern)) AS pattern
    FROM urls ANTI JOIN by_site USING (page_id) JOIN patterns ON regexp_matches(address, regex)
    GROUP BY page_id
)
SELECT page_id, host, path, rule,
       coalesce(verdict, if(pattern IS NULL, 'allow', 'block')) AS verdict, pattern
FROM urls LEFT JOIN by_site USING (page_id) LEFT JOIN by_pattern USING (page_id)
"""
