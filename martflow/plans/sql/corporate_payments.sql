-- Seven rouble measures for each account and day from :first_day through :last_day.
-- regexp_instr compiles a pattern that comes from a subquery once; RLIKE would for every row.
WITH priced AS (
    SELECT o.account_db,
           o.account_cr,
           o.date_op,
           o.amount * q.rate AS roubles,
           regexp_instr(o.op_comment, (
               SELECT max(pattern) FROM mask_list WHERE param_name = :vehicle_list
           )) > 0 AS is_vehicle,
           regexp_instr(o.op_comment, (
               SELECT max(pattern) FROM mask_list WHERE param_name = :food_list
           )) > 0 AS is_food,
           spark_partition_id() AS split
    FROM bank_operation o
    JOIN rate_period q
        ON q.currency = o.currency
        AND o.date_op >= q.valid_from
        AND (q.valid_until IS NULL OR o.date_op < q.valid_until)
    WHERE o.date_op BETWEEN :first_day AND :last_day
),
-- A busy account's postings take a salt from their split. :salts says how many there are.
salted AS (
    SELECT *,
           split % nvl(try_element_at(:salts, xxhash64(account_db)), 1) AS payer_salt,
           split % nvl(try_element_at(:salts, xxhash64(account_cr)), 1) AS payee_salt
    FROM priced
),
legs AS (
    SELECT p.date_op,
           p.roubles,
           p.is_vehicle,
           p.is_food,
           payee.is_tax AS to_tax,
           payer.is_clearing AS from_clearing,
           payee.is_individual AS to_individual,
           inline(array(
               struct(true AS is_debit, payer.account_id, payer.client_id),
               struct(false AS is_debit, payee.account_id, payee.client_id)
           ))
    FROM salted p
    LEFT JOIN account_party payer ON payer.account_id = p.account_db AND payer.salt = p.payer_salt
    LEFT JOIN account_party payee ON payee.account_id = p.account_cr AND payee.salt = p.payee_salt
),
sums AS (
    SELECT account_id,
           client_id,
           date_op,
           sum(roubles) FILTER (WHERE is_debit) AS paid,
           sum(roubles) FILTER (WHERE NOT is_debit) AS received,
           sum(roubles) FILTER (WHERE is_debit AND to_tax) AS tax,
           sum(roubles) FILTER (WHERE NOT is_debit AND from_clearing) AS cleared,
           sum(roubles) FILTER (WHERE is_debit AND is_vehicle IS NOT TRUE) AS not_vehicles,
           sum(roubles) FILTER (WHERE NOT is_debit AND is_food) AS food,
           sum(roubles) FILTER (WHERE is_debit AND to_individual) AS to_individuals
    FROM legs
    WHERE account_id IS NOT NULL
    GROUP BY account_id, client_id, date_op
)
SELECT account_id,
       client_id,
       CAST(coalesce(paid, 0) AS DECIMAL(18, 2)) AS payment_amt,
       CAST(coalesce(received, 0) AS DECIMAL(18, 2)) AS enrollement_amt,
       CAST(coalesce(tax, 0) AS DECIMAL(18, 2)) AS tax_amt,
       CAST(coalesce(cleared, 0) AS DECIMAL(18, 2)) AS clear_amt,
       CAST(coalesce(not_vehicles, 0) AS DECIMAL(18, 2)) AS cars_amt,
       CAST(coalesce(food, 0) AS DECIMAL(18, 2)) AS food_amt,
       CAST(coalesce(to_individuals, 0) AS DECIMAL(18, 2)) AS fl_amt,
       date_op AS cutoff_dt
FROM sums
