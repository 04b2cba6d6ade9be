"""Extract bronze rows from landed listing pages, price downloads, company profiles and dividend histories."""
