SELECT pulocationid, dolocationid FROM yellow_trips
