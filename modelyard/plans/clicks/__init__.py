"""Ad click jobs: click log analysis and conversion (download) prediction."""
