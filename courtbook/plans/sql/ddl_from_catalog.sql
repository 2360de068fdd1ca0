SELECT object_id, schema_name, object_name,
    format(
        E'CREATE TABLE [{}].[{}] ({}\n);',
        replace(schema_name, ']', ']]'),
        replace(object_name, ']', ']]'),
        string_agg(
            format(E'\n    [{}] [{}]', replace(column_name, ']', ']]'), replace(type_name, ']', ']]'))
            || CASE
                WHEN type_name IN ('decimal', 'numeric') THEN format('({},{})', num_precision, num_scale)
                WHEN type_name NOT SIMILAR TO 'n?(var)?char' THEN ''
                WHEN max_length = -1 THEN '(MAX)'
                ELSE format('({})', max_length // if(type_name LIKE 'n%', 2, 1))
            END
            || if(is_nullable, ' NULL', ' NOT NULL') || if(is_identity, ' IDENTITY(1,1)', ''),
            ',' ORDER BY column_no
        )
    ) AS statement
FROM catalog_columns WHERE object_type = 'U'
GROUP BY object_id, schema_name, object_name
