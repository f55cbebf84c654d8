"""Raw landing data: line tables, text files, the storage listing and JSON path mappings."""
