SELECT report_no, area, division, km AS distance_km FROM station_distances WHERE prec = area
