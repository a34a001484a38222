-- The CSV round trip gives back the accounts unchanged.
SELECT customerid, display_name, country, status, opened_at, closed_at FROM customer_accounts
