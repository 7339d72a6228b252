WITH {{postings_once}}
SELECT * FROM once
