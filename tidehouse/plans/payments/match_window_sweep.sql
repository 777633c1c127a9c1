WITH {{payments}},
choices AS (
    SELECT before_s, unnest([1, 5, 30, 300, 3600]) AS after_s
    FROM (SELECT unnest([0, 3, 10, 60]) AS before_s)
),
fitting AS (
    SELECT *, count(*) OVER (PARTITION BY before_s, after_s, pay_seq) AS candidates
    FROM choices LEFT JOIN same_transaction ON gap_s BETWEEN -before_s AND after_s
)
SELECT before_s, after_s, (SELECT count(*) FROM pays) AS payments,
       count(DISTINCT pay_seq) AS covered_payments,
       count(DISTINCT pay_seq) FILTER (candidates > 1) AS ambiguous_payments,
       count(DISTINCT receipt_seq) AS covered_receipts
FROM fitting
GROUP BY before_s, after_s
