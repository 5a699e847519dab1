SELECT dr_no, lat, lon, feature_id, zip_code, community FROM placed_incidents
