-- Stored readings within an inclusive date range.
SELECT * FROM readings WHERE reading_date BETWEEN {from_date} AND {to_date}
