"""Sources and sinks: landed text lines, typed point tables, centroid snapshot files."""
