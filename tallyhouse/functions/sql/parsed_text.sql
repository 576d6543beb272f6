-- Adds the readings of a raw value to the rows of `raw_values`, whose column `raw` holds it.
SELECT
    *,
    regexp_replace(raw, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') AS bare,
    if(regexp_full_match(bare, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'), bare, NULL) AS numeral,
    try_cast(numeral AS DECIMAL(38, 18)) AS as_number,
    try_cast(trunc(as_number) AS BIGINT) AS as_id,
    regexp_extract(bare, '^(\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d|\d\d/\d\d/\d{4})(?:[ T](\d\d:\d\d(?::\d\d(?:\.\d{1,6})?)?)(?:Z|[+-]\d\d:\d\d)?)?$',
                   ['day', 'clock']) AS parts,
    if(parts['clock'] < '24' AND NOT contains(parts['day'], '0000'),
       try_strptime(parts['day'], ['%Y-%m-%d', '%m/%d/%Y', '%Y/%m/%d'])::DATE + try_cast(if(parts['clock'] = '', '00:00', parts['clock']) AS TIME),
       NULL) AS as_time
FROM raw_values
