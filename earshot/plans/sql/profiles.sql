-- The customers that the derived tables are built from.
SELECT * FROM customers
