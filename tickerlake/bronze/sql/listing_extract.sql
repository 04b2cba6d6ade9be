-- Decodes numeric character references, and the named ones that listing pages commonly use.
WITH member_rows AS (
    SELECT page_id, row_position,
           list_transform(cells[1:4], lambda cell: regexp_replace(
               coalesce(array_to_string(list_transform(
                   regexp_extract_all(regexp_replace(cell, '</?[A-Za-z][^>]*>', '', 'g'), '&#?\w+;|[^&]+|&'),
                   lambda piece: CASE
                       WHEN regexp_full_match(piece, '&#\d+;') THEN chr(CAST(piece[3:-2] AS INTEGER))
                       WHEN regexp_full_match(piece, '(?i)&#x[\da-f]+;') THEN chr(CAST('0x' || piece[4:-2] AS INTEGER))
                       ELSE coalesce(MAP {'&amp;': '&', '&lt;': '<', '&gt;': '>', '&quot;': '"', '&apos;': '''',
                                          '&nbsp;': chr(160), '&eacute;': 'é'}[piece], piece)
                   END), ''), ''),
               '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS texts
    FROM {{listing_table_rows}}
    WHERE row_position > 0 AND len(cells) >= 4
)
SELECT page_id, row_position, replace(texts[1], '.', '-') AS symbol,
       texts[2] AS entities, texts[3] AS gics_sector, texts[4] AS gics_industry
FROM member_rows
