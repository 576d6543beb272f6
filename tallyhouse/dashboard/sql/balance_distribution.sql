-- The brackets with an upper bound; zero and everything else have their own.
WITH brackets (label, below) AS (
    VALUES ('1-100', 100), ('100-500', 500), ('500-1000', 1000), ('1000-5000', 5000)
),
placed AS (
    SELECT balance, if(balance = 0, '0', ifnull((SELECT arg_min(label, below) FROM brackets WHERE balance < below), '5000+')) AS range
    FROM user_financials
)
SELECT row_number() OVER (ORDER BY min(balance) NULLS LAST)::INTEGER AS position, range, count(*) AS count
FROM placed
GROUP BY range
