"""Machine learning models for fleet data, each with its training and scoring job."""
