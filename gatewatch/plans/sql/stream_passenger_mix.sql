-- Once all bookings have arrived, the stored counts are those of the batch query.
-- uses: passenger_mix
SELECT * FROM passenger_mix
