-- The purchases that the derived tables are built from.
SELECT * FROM purchases
