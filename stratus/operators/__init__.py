"""DataFrame -> DataFrame operators over readings, stations and stored rollups."""
