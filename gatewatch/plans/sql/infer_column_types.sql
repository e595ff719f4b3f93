-- Each raw column's type by an 80% vote.
-- uses: column_votes
SELECT * EXCLUDE filled_rows FROM column_votes
