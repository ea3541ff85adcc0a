SELECT dir_url, name,
       stand_ins[1] || '/' || CASE WHEN is_unsafe THEN stand_ins[2] ELSE name END AS path,
       octet_length(content) AS n_bytes, sha256(content) AS sha256
FROM (
    SELECT *,
           regexp_matches(name, '[/\\:[:cntrl:]]|\A\.{0,2}\z|~[0-9a-f]{32}\z')
               OR strlen(name) > 255 AS is_unsafe,
           [left(regexp_replace(part, '[^A-Za-z0-9.-]+', '_', 'g'), 100) || '~'
               || left(sha256(part), 32) FOR part IN [dir_url, name]] AS stand_ins
    FROM synced_files
    WHERE content IS NOT NULL
)
