"""Table storage analysis: data files, partitions, folders and nested locations."""
