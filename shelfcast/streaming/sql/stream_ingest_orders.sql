-- Every landed line item, once.
SELECT * FROM page_lines
