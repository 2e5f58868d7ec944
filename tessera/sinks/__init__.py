"""Writers: landed pages, Avro staging, versioned tables and table replacement."""
