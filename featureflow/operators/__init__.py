"""DataFrame -> DataFrame operators over corpus listings, bucket listings and feature tables."""
