try_cast(
    replace(
        regexp_extract(
            regexp_replace($1, '[\s\x{0B}\x{85}\p{Z}.]|R\$', '', 'g'),
            '^[+-]?\d{1,35}(,\d+)?$'
        ),
        ',', '.'
    ) AS DECIMAL(38, 2)
)
