SELECT * FROM geocode_rerun_after_edits
