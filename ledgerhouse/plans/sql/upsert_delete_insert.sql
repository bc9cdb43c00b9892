-- Everything up to the cut-off is one delivery; an id keeps the rows of its last.
SELECT * FROM raw_transactions
QUALIFY transaction_id IS NULL
     OR rank() OVER (PARTITION BY transaction_id ORDER BY greatest(received_date, DATE '2024-11-30') DESC) = 1
