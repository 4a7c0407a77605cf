"""DataFrame -> DataFrame operators of the flow: rules, conforming, pricing, segmentation."""
