SELECT * FROM vessel_tracks WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
