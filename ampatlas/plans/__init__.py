"""Jobs that compose sources and operators into the Bronze, Silver and Gold layers."""
