"""Models trained on the catalog for imputation, segmentation and finding substitute titles."""
