"""Writers: the message topic, JSON record files and table exports."""
