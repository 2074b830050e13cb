-- Raw installment counts with the number that they are read as.
SELECT
    payment_installments AS spelling,
    read_whole(payment_installments) AS installments,
    count(*) AS row_count
FROM raw_payments
GROUP BY ALL
