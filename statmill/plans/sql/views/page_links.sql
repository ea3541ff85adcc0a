-- The href of every anchor, for pages whose only entity is &amp;.
WITH visible AS (
    SELECT page_id,
           regexp_replace(html, '(?is)<!--.*?-->|<script\b.*?</script|<style\b.*?</style', ' ', 'g')
               AS html
    FROM index_pages
), anchors AS (
    SELECT page_id,
           regexp_extract_all(
               html,
               '(?i)<a\s(?:(?:[^>"'']|"[^"]*"|''[^'']*'')*?\s)?'
                   || 'href\s*=\s*("[^"]*"|''[^'']*''|[^\s>]*)',
               1) AS hrefs
    FROM visible
)
SELECT page_id, position,
       replace(CASE WHEN href[1] IN ('"', '''') THEN href[2:-2] ELSE href END, '&amp;', '&') AS href
FROM (
    SELECT page_id, unnest(hrefs) AS href, CAST(unnest(range(len(hrefs))) AS INTEGER) AS position
    FROM anchors
)
