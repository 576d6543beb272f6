-- The brackets with an upper bound; zero and everything else have their own.
WITH brackets (label, below) AS (
    VALUES ('1-500', 500), ('500-1000', 1000), ('1000-5000', 5000), ('5000-10000', 10000)
),
placed AS (
    SELECT
        total_deposits,
        if(total_deposits = 0, 'No Deposit',
           ifnull((SELECT arg_min(label, below) FROM brackets WHERE total_deposits < below), '10000+')) AS range
    FROM user_financials
)
SELECT row_number() OVER (ORDER BY min(total_deposits) NULLS LAST)::INTEGER AS position, range, count(*) AS count
FROM placed
GROUP BY range
