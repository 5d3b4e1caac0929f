-- uses: first_and_last_lines
SELECT unnest([whole, opening, closing]) AS transcript FROM first_and_last_lines
