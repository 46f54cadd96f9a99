-- Every amount text as cents, worked out on its digits: `places` of them precede the cut.
WITH parts AS (
    SELECT DISTINCT amount AS raw_amount,
           regexp_extract(tidy(amount), '^([+-]?)(\d*)\.?(\d*)(?:[eE]([+-]?\d+))?$',
                          ['sign', 'whole', 'fraction', 'exponent']) AS p
    FROM payments
), placed AS (
    SELECT raw_amount, p.sign, ltrim(p.whole || p.fraction, '0') AS digits,
           least(13, greatest(-1, IF(digits = '', 0, length(digits) - length(p.fraction) + 2
                                  + coalesce(try_cast(p.exponent AS DOUBLE), 0))))::INT AS places
    FROM parts
    WHERE p.whole || p.fraction != ''
), cut AS (
    SELECT raw_amount, sign, ('0' || rpad(digits, greatest(places, 0), '0'))::BIGINT AS kept,
           rtrim(IF(places < 0, '0' || digits, digits[places + 1:]), '0') AS rest,
           kept + (rest > '5' OR (rest = '5' AND kept % 2 = 1))::INT AS cents
    FROM placed
)
SELECT raw_amount, (IF(sign = '-', -cents, cents) * 0.01)::DECIMAL(12, 2) AS amount,
       rest != '' AS rounded
FROM cut
WHERE cents < 1000000000000
