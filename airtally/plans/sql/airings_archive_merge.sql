WITH ${merged}
SELECT * FROM merged
