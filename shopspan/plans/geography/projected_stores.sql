SELECT origin, row_no, epsg AS source_epsg, x, y FROM @located_stores
