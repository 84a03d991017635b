SELECT * FROM backfill_gender
