SELECT cid, cntry, clean_cid FROM location_records
