-- The registry, with each all-digit version as a number.
SELECT *, CASE WHEN regexp_full_match(version, '[0-9]+') THEN try_cast(version AS HUGEINT) END
              AS number
FROM model_versions
