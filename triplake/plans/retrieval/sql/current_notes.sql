-- The latest fetch of each url.
SELECT * FROM release_notes
QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, note_id DESC) = 1
