SELECT url, position,
       CASE WHEN json_type(record, '$."Nation ID"') = 'VARCHAR' THEN record ->> '$."Nation ID"' END
           AS nation_id,
       CASE WHEN json_type(record, '$.Nation') = 'VARCHAR' THEN record ->> '$.Nation' END AS nation,
       year, population
FROM call_records SEMI JOIN kept_calls USING (response_id)
